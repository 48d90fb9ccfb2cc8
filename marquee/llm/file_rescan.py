"""Credentials in a new version of a set of files, read only where the texts are new.

The first version fills a ledger of texts (see ``secret_scan``); the second is searched
only for texts that the ledger lacks, each once however many files hold it.

Null texts are skipped. An empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import secret_scan
from marquee.session import fresh_dir

RULES = "credentials-1"
_CREDENTIAL = re.compile(r'''(?:token|secret|password|api_key)"?[ \t]*+[=:][ \t]*+"([A-Za-z0-9_-]{16,}+)"''', re.A | re.I)

_NAMES = "[Tt][Oo][Kk][Ee][Nn]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Aa][Pp][Ii]_[Kk][Ee][Yy]"

#: What ``changed_file_credentials`` returns, for DuckDB over the same table.
CHANGED_FILE_CREDENTIALS_SQL = rf"""WITH found AS (
  SELECT file_id, text, unnest(regexp_extract_all(text, '(?:{_NAMES})"?[ \t]*[=:][ \t]*"([A-Za-z0-9_-]{{16,}})"', 1)) AS value
  FROM file_versions WHERE version = 2)
SELECT file_id, sha256(value) AS secret_sha256, count(*) AS n,
       bool_or(text IN (SELECT text FROM file_versions WHERE version = 1 AND text IS NOT NULL)) AS known_blob
FROM found GROUP BY file_id, value"""


def find_credentials(text: str) -> list[tuple[int, int, str, int]]:
    """The quoted values of tokens, secrets, passwords and keys, as ``secret_scan`` stores findings."""
    return [(m.start(1), 0, "credential", m.end(1)) for m in _CREDENTIAL.finditer(text)]


def scan_versions(files: DataFrame, root: str, versions: tuple[int, int] = (1, 2)) -> DataFrame:
    """Scan two versions of files (file_id, version, text) after each other; return the credentials of the second.

    One row for each file and value: file_id, secret_sha256, n and known_blob (whether
    a file of the first version has the same text). Under ``root`` stay the ledger and
    ``searched``, the number of texts that each scan has read.
    """
    spark, seen, searched = files.sparkSession, 0, []
    files = files.where("text IS NOT NULL")
    for version in versions:
        found = secret_scan.scan(files.where(F.col("version") == version), f"{root}/ledger", path=("file_id", "text"), rules=RULES, find=find_credentials)
        total = secret_scan.read_ledger(spark, f"{root}/ledger").count()
        searched.append((version, total - seen))
        seen = total
    spark.createDataFrame(searched, "version long, texts long").write.parquet(f"{root}/searched")

    values = F.transform("findings", lambda f: F.sha2(F.substr("text", (f["start"] + 1).cast("int"), (f["end"] - f["start"]).cast("int")), 256))
    secrets = (found.where(F.size("findings") > 0)
               .select("file_id", F.sha2("text", 256).alias("blob"), F.explode(values).alias("secret_sha256"))
               .groupBy("file_id", "blob", "secret_sha256").agg(F.count("*").alias("n")))
    first = files.where(F.col("version") == versions[0]).select(F.sha2("text", 256).alias("blob"), F.lit(True).alias("known")).distinct()
    return secrets.join(first, "blob", "left").select("file_id", "secret_sha256", "n", F.coalesce("known", F.lit(False)).alias("known_blob"))


def changed_file_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in the second version of the files, of which only new texts are read."""
    return scan_versions(spark.read.parquet(f"{data_dir}/file_versions.parquet"), fresh_dir(spark, "file-scans"))
