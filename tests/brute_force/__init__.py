"""Reference implementations that compute expected job output row by row in plain Python, independent of the library.

Each module has one function per job, named after that job. It takes ``rules.Tables`` and yields the expected rows.
"""
