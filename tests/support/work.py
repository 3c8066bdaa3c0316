"""Helpers for reading shuffle and scan metrics from executed Spark plans."""


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    return sum(
        _get_metric(node, "shuffleRecordsWritten")
        for node in _get_executed_plan_nodes(df)
    )


def count_scanned_rows(df):
    """Execute the DataFrame and count the rows output by its file scans, before any post-scan filters."""
    return sum(
        _get_metric(node, "numOutputRows")
        for node in _get_executed_plan_nodes(df)
        if node.metrics().contains("numFiles")
    )


def _get_executed_plan_nodes(df):
    df.collect()
    return _flatten_plan(df._jdf.queryExecution().executedPlan())


def _flatten_plan(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return _flatten_plan(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _flatten_plan(node.plan())
    children = node.children()
    return [
        node,
        *(
            descendant
            for i in range(children.size())
            for descendant in _flatten_plan(children.apply(i))
        ),
    ]


def _get_metric(node, name):
    metric = node.metrics().get(name)
    return metric.get().value() if metric.isDefined() else 0
