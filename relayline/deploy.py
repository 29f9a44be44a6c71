"""Making this package importable by the Python workers of a running session.

Jobs that run Python on executors (sends through a publisher client) call
:func:`ship_package` first; it zips the package once per Spark application and
adds it with ``addPyFile``, so a session created elsewhere can run them.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from relayline.workspace import local_path, shared_root

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    try:
        folder = local_path(f"{shared_root(spark)}/relayline/package-{app}")
    except ValueError:
        folder = tempfile.mkdtemp(prefix="relayline-pkg-")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "relayline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _shipped.add(app)
