"""A single interface to the star schema, whether its tables are stored or derived on the fly."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeflow.operators.views import View


class StarSchema:
    """Lazily built dimension and fact DataFrames, accessed by name, e.g. `star["dim_time"]`."""

    def __init__(self, **table_factories: Callable[[], DataFrame]):
        self._tables = table_factories
        self._planned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            self._planned[name] = self._tables[name]()
        return self._planned[name]

    def view(self, view: View) -> DataFrame:
        """Return the result of an analytical view's query over these tables."""
        tables = {name: self[name] for name in view.tables}
        return tables[view.tables[0]].sparkSession.sql(view.query, **tables)
