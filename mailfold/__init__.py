"""mailfold: Spark jobs for marketing-email analytics.

Collected marketing mail, model annotations, a catalogue of online stores,
newsletter signups and signup-bot logs become DataFrames; the operators in
this package classify mail, extract links, match senders to stores and
signups, maintain a campaign mart and report on revenue, coverage and
failures.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
