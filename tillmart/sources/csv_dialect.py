"""The CSV dialect shared by feeds and exports."""

# Use a header row, escape quotes by doubling them, and preserve whitespace. By default, Spark escapes
# with a backslash and trims whitespace on write.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches the contents of a quoted field. Possessive quantifiers prevent backtracking on long input.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
