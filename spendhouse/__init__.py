"""spendhouse: a Spark warehouse for published payments from drug and device makers
to clinicians and teaching hospitals.

Every job is a ``DataFrame -> DataFrame`` function built from Spark built-ins; the
pipelines in :mod:`spendhouse.plans` compose them.
"""

__version__ = "0.1.0"
