"""Default parameters of the standard reports and incremental jobs.

The incremental jobs take ``as_of`` explicitly and never read the clock; the
values below are the defaults the report entry points run with.
"""

# Reporting instant used by the standard reports (UTC).
AS_OF = "2020-07-01 12:00:00"
# Calendar day before AS_OF: the last day ad statistics are complete for.
YESTERDAY = "2020-06-30"

# Standard monthly order-sales window, both ends inclusive.
SALES_WINDOW = ("2020-01-01 00:00:00", "2020-01-31 00:00:00")
# History covered by the sales analytics reports, both ends inclusive.
HISTORY = ("2018-01-01 00:00:00", "2020-06-30 23:59:59")

# Seeds and steps of the three incremental loads.
SALES_SEED = "2017-01-01 00:00:00"      # mark of an empty order-sales table
SALES_STEP_DAYS = 30                     # catch-up step of the order-sales load
RESTATE_MONTHS = 6                       # restatement horizon
CALLS_START = "2018-01-02 00:00:00"      # first second an empty calls table loads
CALLS_SEED = 1514851199                  # CALLS_START minus one second, as epoch seconds
CALLS_STEP_DAYS = 10                     # catch-up step of the calls load
CALLS_STEP_SECONDS = 864_000             # the same step in seconds
CALLS_MAX_LAG_SECONDS = 2_629_743        # lag beyond which a calls range is capped
STATS_SEED = ("2017-03-01", "2017-03-11")  # first window of an empty cost table
STATS_WINDOW_DAYS = 11                   # days per ad-stats request
