"""Run named queries on small synthetic inputs for comparison with hand-computed results."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cabledger.catalog import discover_queries
from tests.support.rows import write_tables
from tests.support.sessions import submit_jobs


@dataclass(frozen=True)
class Example:
    """Input tables and the ``expected`` values of ``columns`` (SQL) in rows matching ``where``."""

    columns: str
    expected: Sequence[tuple]
    trips: Sequence[Mapping] = ()
    reissues: Sequence[Mapping] = ()
    files: Mapping[str, Sequence[str]] = field(default_factory=dict)
    where: str = "true"


def run_examples(
    spark: SparkSession, examples: Mapping[str, Example], tmp_path_factory
) -> Mapping:
    """Map each query name to a future of its result rows, with floats rounded to six decimals."""
    data_dirs = {
        name: write_tables(
            tmp_path_factory.mktemp(name),
            example.trips,
            example.reissues,
            example.files,
        )
        for name, example in examples.items()
    }

    def round_if_float(value):
        return round(value, 6) if isinstance(value, float) else value

    def run_example(session: SparkSession, name: str) -> Counter:
        result_df = discover_queries()[name](session, data_dirs[name])
        example = examples[name]
        sql = f"SELECT {example.columns} FROM {{result}} WHERE {example.where}"
        rows = session.sql(sql, result=result_df).collect()
        return Counter(tuple(map(round_if_float, row)) for row in rows)

    futures = submit_jobs(spark, run_example, [(name,) for name in examples])
    return {name: future for (name,), future in futures.items()}
