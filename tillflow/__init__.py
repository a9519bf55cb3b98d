"""tillflow: Spark jobs for restaurant point-of-sale order data.

Raw till exports (order lines, line options, a calendar) are conformed into
typed silver tables, cleaned and priced exactly, enriched with the calendar
and summarised into gold marts, dashboard figures, chart data, audits and
customer analytics.  Every operator is a DataFrame-to-DataFrame function built
from Spark's own expressions.
"""

__version__ = "0.1.0"
