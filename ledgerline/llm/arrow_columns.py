"""Column functions whose work is done on whole Arrow batches.

Spark reads the annotations of a UDF as objects, so this module keeps them
evaluated.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_column(run: Callable, result: str) -> Callable[[Column], Column]:
    """A function of a text column; ``run`` maps an iterator of Arrow arrays to one of results."""
    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(texts)

    udf = F.arrow_udf(batches, result)
    return lambda text: udf(text.cast("string"))
