"""The one-line text reports of the traffic summary.

``format_string`` uses Java's formatter, which rounds half up on the shortest
decimal form that identifies the double (so 0.15 to one place is 0.2 and
1.03125 to four places is 1.0313).  That is the rounding the report lines use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_ENOUGH_DATA = "Not enough data"
UNIQUE_URL_REPORT = "UniqueUrl"
AVG_DURATION_REPORT = "AvgDuration"


def unique_url_line(once_only_urls: Column, sessions: Column, ratio: Column) -> Column:
    """``'<urls> <sessions> => avg unique per session <ratio, 4 places>'``."""
    return F.when(sessions == 0, F.lit(NOT_ENOUGH_DATA)).otherwise(
        F.format_string("%d %d => avg unique per session %.4f", once_only_urls, sessions, ratio))


def avg_duration_line(multi_hit_sessions: Column, seconds_per_hit: Column) -> Column:
    """``'<seconds per hit, 6 places> seconds'``."""
    return F.when(multi_hit_sessions == 0, F.lit(NOT_ENOUGH_DATA)).otherwise(
        F.format_string("%.6f seconds", seconds_per_hit))
