"""Text matching and deterministic pseudorandom numbers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lit, md5

from dimlake.functions.sql import Expression, as_column


def contains_ignore_case(text: Expression, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case for ASCII only."""
    return as_column(text).rlike("(?i)" + re.escape(substring))


def deterministic_randint(
    key: Expression, salt: str, seed: int, upper_bound: Column | int
) -> Column:
    """Hash the arguments to a uniformly distributed integer in ``[0, upper_bound)``.

    Unlike ``rand``, it does not depend on partitioning or task retries. Different salts give
    independent values, and MD5 makes them reproducible in any other SQL engine.
    """
    digest = md5(concat(lit(f"{seed}:{salt}:"), as_column(key).cast("string")))
    return (conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % upper_bound).cast(
        "int"
    )
