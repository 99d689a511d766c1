"""Tables updated from file streams, tolerating arbitrarily late and duplicate rows."""
