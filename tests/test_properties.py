import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import crosswalk_rows
from tessera.plans.identity import build_identity_components, crosswalk_rows as spark_crosswalk
from tessera.sources.form_csv import parse_pages
from tessera.sources.tables import read_source

# Made-up field texts mixing the characters that need CSV quoting.
FIELD = st.one_of(st.text(alphabet=list('ab ,"\n\r\'é'), max_size=8), st.just("NULL"))


def _page(header, rows, line_end):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    writer.writerow(header)
    writer.writerows(rows)
    return buf.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(width=st.integers(1, 4), data=st.data(), line_end=st.sampled_from(["\n", "\r\n"]))
def test_csv_round_trip(spark, width, data, line_end):
    rows = data.draw(st.lists(st.lists(FIELD, min_size=width, max_size=width), max_size=5))
    # A record that is one empty field is a blank line, which the reader skips.
    rows = [r for r in rows if r != [""]]
    body = _page([f"h{i}" for i in range(width)], rows, line_end)
    df = spark.createDataFrame([(1, body)], "export_id bigint, body string")
    got = [list(r["values"]) for r in parse_pages(df).orderBy("record_no").collect()]
    assert got == [[v if v != "" else None for v in r] for r in rows]


def test_identity_components_match_union_find(spark, sf01):
    pages = read_source(spark, sf01, "link_payloads")
    rows = crosswalk_rows([(r.payload_id, r.body) for r in pages.collect()])
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent.setdefault(r[0], r[0])
    owner = {}
    for r in rows:
        if r[2] == "":
            continue
        key = (r[1], r[2])
        if key in owner:
            a, b = find(owner[key]), find(r[0])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[key] = r[0]
    comp = {x: find(x) for x in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {(r.ehb_id, r.component_id, r.component_size)
           for r in build_identity_components(spark_crosswalk(pages)).collect()}
    assert got == {(x, c, sizes[c]) for x, c in comp.items()}
