"""Secret scans: every rule in one pass over the bytes of a text.

The rules are public token formats.  ``assign``, ``access`` and ``hex`` are the
base kinds; the others name the issuer of the token they find.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.llm.automata import Rule, compile_rules
from mercato.llm.spans import SPANS, count_kind, digest, joined
from mercato.sources.tables import table_path

BASE_KINDS = ("assign", "access", "hex")

RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        min_tail=6,
        ignore_case=True,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", min_tail=16),
    Rule("hex", "[0-9a-f]{8}", "[0-9a-f]", min_tail=16),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY----", "-"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", min_tail=10),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", min_tail=36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", min_tail=10),
    Rule("google", "AIza", "[A-Za-z0-9_-]", min_tail=35),
    Rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", min_tail=16),
)


def find_secrets(
    docs: DataFrame, text_col: str = "text", out_col: str = "secrets", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """``docs`` with ``out_col``: the secrets of each whole text as (kind, start, end), by start.

    Offsets count code points and ends are exclusive.  A null or empty text
    has no secrets.  Repeated rows are scanned alike; other columns, whatever
    their names, pass through (an existing ``out_col`` is replaced).
    """
    automaton = compile_rules(rules)

    @pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in automaton.spans(t)] for t in texts])

    return docs.withColumn(out_col, scan(F.col(text_col)))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans found."""
    found = find_secrets(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")).drop("text")
    order = [r.kind for r in RULES]
    return found.select(
        "doc_id",
        *[count_kind("secrets", kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        digest("secrets", BASE_KINDS, by_start=True).alias("base_sha256"),
        joined("secrets", order, by_start=True).alias("spans"),
    )
