"""tillroll: daily retail operations jobs as Spark DataFrame operators.

Retail calendars, factor-based sales plans, promotion interval joins, as-of index joins,
P&L derivation and restatement, labelled fault injection, data-quality audits, incremental
partitioned output with a run ledger, and per-store text reports.
"""

__version__ = "0.1.0"
