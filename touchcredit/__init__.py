"""touchcredit: multi-touch marketing attribution as Spark DataFrame jobs.

Touchpoints become per-user journeys; journeys are credited to channels by
first-touch, last-touch and Markov removal-effect models; the credit is joined
with campaign spend for cost-per-acquisition and budget proposals.  Every
operator is a function from DataFrames to DataFrames so that Catalyst plans
the whole job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
