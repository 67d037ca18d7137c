"""Jobs that watch over live data: reruns and small cases made up for the tests."""

import os
from candela.plans import jobs


def test_second_correction_changes_nothing(spark, data_root, scratch):
    root, location = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "bars")
    first = jobs.late_print_bar_correction(spark, root, location)
    assert first.count() > 0
    assert jobs.late_print_bar_correction(spark, root, location).count() == 0
