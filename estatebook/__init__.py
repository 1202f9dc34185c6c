"""estatebook: property-portfolio reporting as Spark DataFrame operators.

The package validates portfolio exports (properties, tenants, financials,
receivables, invoices, work orders, compliance findings, leasing), builds the
management reports on top of them, shapes BI tables and watchlists, and writes
rule-based monthly narratives.  Every operator takes and returns DataFrames;
only the jobs in :mod:`estatebook.plans` trigger actions and write outputs.
"""

__all__ = ["schemas"]
