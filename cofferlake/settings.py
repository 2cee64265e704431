"""Runtime settings shared by the jobs."""

import os
from datetime import date

from pyspark.sql import SparkSession

from cofferlake.functions.tokens import TokenKey

# Default as-of date for reports.
AS_OF = date(2026, 9, 18)

TOKEN_KEY_CONF = "spark.cofferlake.token.secret"
TOKEN_KEY_ENV_VAR = "COFFERLAKE_TOKEN_KEY"


def token_key(spark: SparkSession) -> TokenKey:
    """Read the tokenisation key from the Spark config, falling back to the environment. There is no default."""
    return TokenKey(
        spark.conf.get(TOKEN_KEY_CONF, None) or os.environ.get(TOKEN_KEY_ENV_VAR)
    )
