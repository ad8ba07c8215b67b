"""Retail sales and stock analytics on Spark.

The package turns a grocery chain's daily feed (receipt lines, stock counts, a business
calendar and the product and store masters) into a weekly product-by-store fact table,
publishes it with its dimensions, and offers the data-quality profiles and dashboard
reports that go with it. Every operator is a function from DataFrames to DataFrames, so
Catalyst plans each job as a whole.

Subpackages:

- ``functions``: column expressions and small join helpers shared by the operators.
- ``sources``: table loading, CSV and Parquet files, the landing area and the catalog.
- ``operators``: the daily position, the weekly fact, profiles and reports.
- ``plans``: whole jobs, each a function of a session and a data folder.
- ``streaming``: the daily sums and the weekly fact kept current from a stream of lines.
"""

__version__ = "0.1.0"
