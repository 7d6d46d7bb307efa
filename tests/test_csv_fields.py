import itertools
import re

from staylift.sources.csv import FIELD_PATTERN, has_field_count
from staylift.sources.local import create_local_dataframe


def test_has_field_count_matches_record_regex(spark):
    # Generate every short record, valid or malformed, from a non-ASCII letter and CSV special characters.
    records = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('é,"\n', repeat=length)
    ]
    df = create_local_dataframe(
        spark, [(record,) for record in records], "record STRING"
    )
    pattern = re.compile(f"{FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN}")
    actual = df.selectExpr("record", has_field_count("record", 3)).collect()
    assert dict(actual) == {
        record: bool(pattern.fullmatch(record)) for record in records
    }
