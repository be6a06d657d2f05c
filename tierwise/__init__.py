"""tierwise: customer value (recency, frequency, monetary) scoring on Spark.

The package turns raw sales-ERP exports into dated customer tier snapshots and
answers portfolio questions over the stored snapshot history.

Layout
------
``functions``  Column expressions (relation decoding, recency, scores, tiers, formatting).
``sources``    Declared export schemas, schema-checked scans, roster validation, table storage.
``operators``  DataFrame-to-DataFrame stages: orders, managers, scoring, ranking, history,
               portfolio and reports.
``plans``      End-to-end jobs: scoring a run, publishing it, the portfolio view, backfills.
"""

from tierwise.config import RunParameters, ScoringConfig

__all__ = ["RunParameters", "ScoringConfig"]
