"""cartlake: online-retail lake analytics as composable Spark DataFrame functions.

Layers:

* ``cartlake.functions`` - column expressions (parsing, rounding, calendar helpers).
* ``cartlake.sources``   - readers and writers for the lake's raw and processed zones.
* ``cartlake.operators`` - pure ``DataFrame -> DataFrame`` cleaning, reports and checks.
* ``cartlake.plans``     - jobs that read a lake snapshot, run operators and write tables.
* ``cartlake.streaming`` - Structured Streaming versions of the cleaning and reports.
"""

__version__ = "0.1.0"
