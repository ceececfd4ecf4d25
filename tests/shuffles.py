"""What a job moved between tasks, read from the metrics of its executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Runs the job and adds up a metric of its exchanges."""
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            if name == "ShuffleExchangeExec":
                total += node.metrics().apply(metric).value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total
