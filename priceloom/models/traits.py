"""Model features encoded as token arrays, so null and unseen values need no special handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def categorical_tokens(**features: Column) -> Column:
    """Return an array of `name =value` tokens. The space prevents collisions with title words."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(f"{name} "), value.cast("string"))
            for name, value in features.items()
        )
    )


def log2_bucket(count: Column) -> Column:
    """Bucket a count by powers of two: 1, 2, 3-4, 5-8 and so on. Counts below 1 yield null."""
    return F.ceil(F.log2(count))
