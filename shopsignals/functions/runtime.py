"""Make the package importable on executors before Python code runs there.

Arrow UDFs and ``mapInPandas`` functions defined in this package are pickled
by reference, so executors must be able to import ``shopsignals``.  When the
package is not installed on the cluster, it is zipped once per driver process
and handed to ``SparkContext.addPyFile``, which distributes it to every
executor (the same mechanism as ``--py-files``).
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[int] = set()


def _package_zip() -> str:
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="shopsignals-pyfiles-")
    path = os.path.join(out_dir, "shopsignals.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    return path


def ensure_on_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    sc.addPyFile(_package_zip())
    _shipped.add(key)
