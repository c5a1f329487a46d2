"""Labelled synthetic credentials in well-known formats, for use when no examples are available."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BASE62 = string.digits + string.ascii_letters

# Published credential formats. Each part is a literal string or an (alphabet, length) pair.
CREDENTIAL_FORMATS = {
    "aws_session_key": ["ASIA", (string.ascii_uppercase + "234567", 16)],
    "aws_secret_key": [(_BASE62 + "+/", 40)],
    "github_token": ["gh", ("opsu", 1), "_", (_BASE62, 36)],
    "gitlab_token": ["glpat-", (_BASE62 + "_-", 20)],
    "google_api_key": ["AIza", (_BASE62 + "_-", 35)],
    "slack_bot_token": [
        "xoxb-",
        (string.digits, 12),
        "-",
        (string.digits, 13),
        "-",
        (_BASE62, 24),
    ],
    "stripe_key": [("rs", 1), "k_live_", (_BASE62, 24)],
}


def generate_fake_credential(kind: str, rng: random.Random) -> str:
    """Generate a random string in the format of `kind`. It is not a working credential."""
    return "".join(
        part if isinstance(part, str) else "".join(rng.choices(part[0], k=part[1]))
        for part in CREDENTIAL_FORMATS[kind]
    )


def generate_fake_credentials(
    spark: SparkSession, per_kind: int = 400, seed: int = 0
) -> DataFrame:
    """Generate `per_kind` rows of `kind` and `value` for each entry in `CREDENTIAL_FORMATS`."""
    rng = random.Random(seed)
    kinds = [kind for kind in CREDENTIAL_FORMATS for _ in range(per_kind)]
    values = [generate_fake_credential(kind, rng) for kind in kinds]
    return spark.createDataFrame(pa.table({"kind": kinds, "value": values}))
