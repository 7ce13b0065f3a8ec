from wattloom.sources.landing import read_landed_records
from wattloom.sources.listing import list_files


def test_small_files_are_listed_and_read_with_few_tasks(spark, tmp_path):
    for i in range(200):
        (tmp_path / f"{i}.json").write_text("[1, 2]")
    files = list_files(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert read_landed_records(files).count() == 400
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) == 2
