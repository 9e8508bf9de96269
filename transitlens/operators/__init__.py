"""DataFrame-to-DataFrame operators shared by the feed jobs.

Series operators take ``keys=()`` so that one call handles many stations,
bases or boroughs at once: windows then partition by the keys instead of
running in a single task.
"""
