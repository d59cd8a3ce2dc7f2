"""Ready-made reports and jobs over a folder of tables.

Each function takes the session and the folder holding the tables
(``<dir>/<table>.parquet``), reads only what it needs and returns a lazy
DataFrame. Report clocks (``as_of``) are explicit parameters so results are
reproducible; pass the real clock for a live dashboard.
"""

from datetime import datetime, timezone

# Default report clock: the end of the captured span of the bundled tables.
DEFAULT_AS_OF = datetime(2025, 3, 10, 0, 0, 0, tzinfo=timezone.utc)
