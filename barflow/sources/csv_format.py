"""The CSV dialect for all library output, chosen so that values round-trip unchanged."""

_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TIME_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}

# Quoted fields may contain line breaks, so files are not splittable. This cap keeps them small.
ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    **TIME_OPTIONS,
    "lineSep": "\n",
    "maxRecordsPerFile": ROWS_PER_FILE,
}

# For files written with WRITE_OPTIONS. An explicit lineSep preserves carriage returns in values.
READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "lineSep": "\n",
}

# Maps column names to vendor file headers. All other headers are lowercase.
HEADER_NAME_MAP = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}
