"""Billing-outreach campaigns as Spark jobs.

The package finds accounts whose next bill is about to change (a first
trade-in credit is pending, or a trade-in promotion has paid its last
credit), rolls their line items up to one record per account, resolves
contact details, suppresses accounts contacted recently, renders email and
SMS payloads, hands them off, and keeps a pseudonymised contact history.

Layout:

* ``sources``    readers that conform source tables and candidate files
* ``functions``  column expressions (normalisation, hashing, sealing, dates)
* ``operators``  DataFrame-to-DataFrame steps (filters, joins, rollups, ...)
* ``plans``      end-to-end jobs built from the operators
* ``streaming``  Structured Streaming runners of the same transforms
"""

from billreach.settings import RunSettings

__all__ = ["RunSettings"]
