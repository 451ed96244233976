"""The jobs, one module per subject.

A module first has its transformations, as functions of DataFrames. Below them stand its ready-made
queries, each a function of a session and a folder with the `schemas.TABLES`, with the site's usual
parameters. Those that write tables take an `output` folder, and use a scratch folder without one.
Most have an independent statement of their result in `sql/`, against which they are tested.
"""
