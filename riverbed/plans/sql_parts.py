"""Fragments shared by the reference SQL (DuckDB) kept beside each job."""

# One white-space character as DuckDB writes it: the Unicode White_Space
# characters plus U+001C..U+001F (the same set the jobs split words on).
DUCK_WHITE_SPACE = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# A run of those characters.
DUCK_WHITE_SPACE_RUN = DUCK_WHITE_SPACE + "+"

# A run of the six ASCII white-space characters.
DUCK_ASCII_SPACE_RUN = r"[\x{9}-\x{d} ]+"

# The epoch, as the origin that aligns DuckDB's time buckets with Spark's windows.
DUCK_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
