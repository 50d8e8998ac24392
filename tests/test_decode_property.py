"""Identifier decoding agrees with a plain-Python statement of the rule on random indexes."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.functions.identifiers import with_decoded_index


def decode(index):
    token = None
    if index is not None:
        pieces = index.split("|") if len(index) > 10 else index.split("_")
        token = pieces[1] if len(pieces) > 1 else None
    cell = "XX" if token is None else token.strip(" \t\n\r")
    site = cell[:6] if len(cell) < 8 else cell[:2] + cell[4:8]
    sector = cell if len(cell) < 8 else cell[:2] + cell[4:9]
    return cell, site, sector, site[:2]


indexes = st.one_of(st.none(), st.text(alphabet="AKH0147GB_| \t", min_size=0, max_size=16))


@settings(max_examples=8, deadline=None)
@given(st.lists(indexes, min_size=1, max_size=300))
def test_decoding_matches_python_rule(spark, batch):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "n long, equipment_index string")
    got = {r.n: (r.cell, r.site, r.sector, r.province) for r in with_decoded_index(df).collect()}
    for i, x in enumerate(batch):
        assert got[i] == decode(x), x
