"""ravelin: Spark-native jobs for review reports, trip statistics, proper-noun
mention windows over a message feed, and item-based collaborative filtering.

Every job is a composition of DataFrame operations, so Catalyst plans it and
the work stays distributed; Python runs inside tasks only where Spark has no
built-in expression (parsing Python dict literals).
"""

__version__ = "0.1.0"
