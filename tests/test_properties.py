from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlens.functions.funnel import MEASURES
from adlens.operators import reports as R
from tests.helpers import ad_rows, rows_of

small = st.one_of(st.none(), st.integers(min_value=-1, max_value=5))
price = st.one_of(st.none(), st.sampled_from([0.0, 125.0, 2000.0, 3000.0]))
text = st.one_of(st.none(), st.sampled_from(["", " ", "A", "a", "其他", "移动"]))

row = st.fixed_dictionaries(
    {
        "requestmode": small, "processnode": small, "iseffective": small, "isbilling": small, "isbid": small,
        "iswin": small, "adorderid": small, "winprice": price, "adpayment": price, "provincename": text,
        "cityname": text, "ispname": text, "networkmannername": text, "devicetype": small, "client": small,
        "adplatformproviderid": small, "appname": text,
    }
)

BY = [["provincename", "cityname"], ["ispname"], ["networkmannername"], ["devicetype"], ["client"],
      ["adplatformproviderid"]]


def _totals(df):
    return tuple(round(x or 0, 6) for x in df.groupBy().sum(*MEASURES).first())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_funnel_properties(spark, rows):
    events = ad_rows(spark, rows)
    totals = {tuple(by): _totals(R.funnel_report(events, by)) for by in BY}
    assert len(set(totals.values())) == 1
    for r in R.funnel_report(events, ["provincename", "cityname"]).collect():
        assert r["adrequest"] <= r["yxrequest"] <= r["ysrequest"]
    exclusive = R.funnel_report(events, ["provincename"], "exclusive", True).collect()
    assert all(r["dapcost"] == 0.0 for r in exclusive)
    one = rows_of(R.funnel_report(events.repartition(1), ["provincename", "cityname"]))
    many = rows_of(R.funnel_report(events.repartition(7), ["provincename", "cityname"]))
    assert one == many


def test_profiles_do_not_depend_on_partitioning(spark, sf001):
    from adlens.operators.tagging import user_profiles
    from adlens.plans.apps import tagging_dictionary
    from adlens.sources.tables import read_ad_log, read_table

    events = read_ad_log(spark, sf001)
    dictionary, stops = tagging_dictionary(spark, sf001), read_table(spark, sf001, "stop_words")
    one = rows_of(user_profiles(events.repartition(1), dictionary, stops))
    many = rows_of(user_profiles(events.repartition(11, "sessionid"), dictionary, stops))
    assert one == many
