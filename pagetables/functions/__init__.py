"""Column expressions for cleaning scraped text: whitespace, labels, numbers, dates, URLs.

Every function takes and returns :class:`pyspark.sql.Column` and is built only from
Spark's own functions, so it runs inside whole-stage code generation.
"""

from pagetables.functions.text import (
    build_url,
    drop_time,
    extract_between,
    first_match,
    id_from_url,
    join_labels,
    labelled_dates,
    squash_ws,
    strip_tokens,
    trim_ws,
)
from pagetables.functions.numbers import (
    first_int,
    lenient_double,
    lenient_long,
    page_count,
    percent_to_ratio,
    scale_wan,
)
from pagetables.functions.dates import (
    complete_year,
    date_tokens,
    relative_date,
    utc_date,
    normalise_date,
)

__all__ = [
    "build_url", "drop_time", "extract_between", "first_match", "id_from_url", "join_labels",
    "labelled_dates", "squash_ws", "strip_tokens", "trim_ws", "first_int", "lenient_double",
    "lenient_long", "page_count", "percent_to_ratio", "scale_wan", "complete_year",
    "date_tokens", "relative_date", "utc_date", "normalise_date",
]
