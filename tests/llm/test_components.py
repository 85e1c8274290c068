"""Connected components of chains, stars and repeated links."""

import random
import uuid

from tideway.llm.components import connected_components


def test_few_links_take_few_tasks_whatever_the_number_of_partitions(spark):
    """Every task of a shuffle leaves files, which fill a disk when many rounds use hundreds of tasks for few links."""
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 200)] + [(300, 250), (250, 275), (275, 300), (5, 5), (400, None)]
    rng.shuffle(links)
    root = {k: 0 for k in range(61)} | {k: 100 for k in range(100, 200)} | {k: 250 for k in (250, 275, 300)}
    context, group = spark.sparkContext, uuid.uuid4().hex
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    frame = spark.createDataFrame(links + links[:50], "a long, b long")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup(group, "components")
        found = connected_components(frame)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, found.collect())) == sorted(root.items())
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert 0 < sum(tasks) < 6000
