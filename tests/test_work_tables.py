"""Intermediate tables belong to the thread and the block that made them."""

import threading

from hotgrid.work_tables import materialize, work_tables


def test_a_block_leaves_the_tables_of_other_threads_alone(spark):
    made, opened, ended = {}, threading.Event(), threading.Event()

    def other():
        with work_tables(spark):
            made["table"] = materialize(spark.range(7))
            opened.set()
            ended.wait(60)
            made["rows"] = made["table"].count()

    with work_tables(spark):
        thread = threading.Thread(target=other)
        thread.start()
        assert opened.wait(60)
        mine = materialize(spark.range(3))
        assert mine.count() == 3
    ended.set()
    thread.join()
    assert made["rows"] == 7


def test_the_last_table_can_outlive_its_block(spark):
    with work_tables(spark) as outer:
        with work_tables(spark, keep_last=True):
            materialize(spark.range(5))
            last = materialize(spark.range(2))
        assert last.count() == 2 and len(outer) == 1
