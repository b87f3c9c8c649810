"""Statistical models of orders.

Each model pre-aggregates the orders into weighted groups in a single pass and is fitted on those
aggregates, so training iterations never rescan the orders.
"""
