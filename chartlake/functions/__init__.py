"""Column functions: native Spark expressions, no Python per row."""

from chartlake.functions.chart import parse_count, strip_quotes, uri_to_id
from chartlake.functions.dates import epoch_to_local, months_before, run_date_labels
from chartlake.functions.text import clean_text, remove_punctuation, remove_urls, tokens

__all__ = [
    "parse_count", "strip_quotes", "uri_to_id", "epoch_to_local", "months_before",
    "run_date_labels", "clean_text", "remove_punctuation", "remove_urls", "tokens",
]
