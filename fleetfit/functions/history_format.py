"""The text format of usage histories: one file per series, one ``TIME;VALUE`` line per sample."""

# File names encode the resource and the user. Imports accept unsigned numeric user ids or,
# optionally, any name. The export pattern must match every possible bigint user id.
IMPORT_FILENAME_PATTERN = r"\A(cpu|ram|disk)_([0-9]{1,18})_history\.txt\z"
NAMED_IMPORT_FILENAME_PATTERN = r"(?s)\A(cpu|ram|disk)_(.+)_history\.txt\z"
EXPORT_FILENAME_PATTERN = r"\A(cpu|ram|disk)_(-?[0-9]{1,19})_history\.txt\z"
FILENAME_EXPR = "concat(resource, '_', user_id, '_history.txt')"

# Each line holds an ISO local timestamp (seconds and fraction optional) and a decimal number.
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
)
VALUE_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
LINE_PATTERN = rf"\A{TIMESTAMP_PATTERN};{VALUE_PATTERN}\z"


def time_text(ts: str) -> str:
    """Format ``ts`` at the shortest lossless precision: minute, second, milli- or microsecond."""
    text = f"replace(CAST({ts} AS string), ' ', 'T')"
    width = (
        f"CASE WHEN length({text}) > 23 THEN 26 WHEN length({text}) > 19 THEN 23 "
        f"WHEN endswith({text}, ':00') THEN 16 ELSE 19 END"
    )
    return f"rpad({text}, {width}, '0')"


def format_line(ts: str, value: str) -> str:
    """Format a sample as a ``TIME;VALUE`` line, including the trailing newline."""
    return rf"concat({time_text(ts)}, ';', CAST({value} AS string), '\n')"
