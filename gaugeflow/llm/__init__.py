"""Text corpus preparation for language-model training: filtering, deduplication and encoding.

Unless documented otherwise, an operator reads only `doc_id` and `text`, so other columns can have
any name; treats null text as empty; never truncates text; produces a result for every row,
including duplicate rows and null ids; and returns an empty result for empty input.
"""

from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)
