"""payguard: Spark-native fraud analytics over payment transactions.

The package is organised by role:

* ``payguard.sources``    - reading and writing tables, CSV uploads, split folders, topics.
* ``payguard.functions``  - Column expressions shared by batch, stream and ad-hoc scoring.
* ``payguard.operators``  - DataFrame -> DataFrame building blocks (features, sampling,
  exploration, profiling, evaluation curves, models, alerts).
* ``payguard.streaming``  - Structured Streaming decode, features, scoring and quarantine.
* ``payguard.plans``      - named reports and jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
