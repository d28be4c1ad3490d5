"""payscope: payment transaction analytics and risk monitoring on Spark.

The library turns raw pay-in and payout feeds into one USD transaction
table and computes daily KPIs, merchant and channel trends, repeatable audit
samples, merchant and user investigations and rule-based risk watchlists.
Every report is a lazy DataFrame over all merchants and users at once.

Layout:

* ``sources``   - typed reads of the raw feeds, CSV feed parsing, loaders,
                  constraint checks, detail projections and publishing.
* ``functions`` - column expressions: success policies, rule ladders,
                  safe ratios, time-of-day and amount-pattern flags.
* ``operators`` - reusable DataFrame operators: currency conversion,
                  dimensions, activity metrics, rankings, windows, samples.
* ``plans``     - the reports, each a function of DataFrames, plus
                  ``plans.jobs`` with one (spark, folder) entry per report.
* ``streaming`` - incremental maintenance of the transaction table.
"""

DEFAULT_AS_OF = "2025-11-30"
DEFAULT_MONTH = "2025-11"
