"""Physical plan shapes: the business question shuffles once; the load runs without Python."""

import os
import re
from lakeforge.plans import reasons
from test_landing import landing

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas"


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_business_question_shuffles_once(spark, sf001):
    plan = executed(reasons.second_most_frequent_termination_reason(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "TakeOrderedAndProject" in plan
    assert not re.search(PYTHON_NODES, plan)
