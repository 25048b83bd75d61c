"""End-to-end pipeline orchestration, from the broker to the registered gold views."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from gaugeflow.config import Quality
from gaugeflow.functions.times import HOUR
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.plans import gold, gold_refresh, quality, runs, silver
from gaugeflow.session import run_concurrently
from gaugeflow.sources.brokers import Broker
from gaugeflow.streaming.bronze import land_available


def run_pipeline(
    lake: Lakehouse,
    broker: Broker,
    config: Quality = Quality(),
    as_of: datetime | None = None,
    full: bool = False,
) -> None:
    """Ingest available broker messages and build silver and gold, validating each layer.

    With `full`, silver and gold are rebuilt from all of bronze. Otherwise the run is incremental,
    and only dates in the volume check's lookback window are validated. Unless `fail_on_error` is
    set, each layer's checks run concurrently with the next step. Each layer's duration and row
    counts are recorded in the `layer_runs` log.
    """
    as_of = as_of or datetime.now(UTC)
    lookback = ((as_of - config.bronze.volume_hours * HOUR).date(), as_of.date())

    def check_and_run(layer: str, next_step: Callable[[], None]) -> None:
        check = partial(
            quality.check_layer, lake, layer, config, as_of, None if full else lookback
        )
        if config.fail_on_error:
            check()
            next_step()
        else:
            run_concurrently(lake.spark, next_step, check)

    run_silver = partial(silver.build_silver if full else silver.update_silver, lake)
    run_gold = partial(gold.build_gold if full else gold_refresh.update_gold, lake)
    with runs.layer_meter(lake) as run_with_metrics:
        run_with_metrics("bronze", partial(land_available, lake, broker))
        check_and_run("bronze", partial(run_with_metrics, "silver", run_silver))
        check_and_run("silver", partial(run_with_metrics, "gold", run_gold))
    check_and_run("gold", partial(gold.register_gold, lake))
