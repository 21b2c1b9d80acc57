"""How many Spark jobs some work takes."""

import uuid


def jobs_of(spark, work) -> int:
    """Run ``work`` and count the jobs that it started from this thread."""
    group, sc = uuid.uuid4().hex, spark.sparkContext
    sc.setJobGroup(group, "counted work")
    try:
        work()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))
