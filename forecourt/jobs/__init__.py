"""Job entry points. Each job is a function that reads source tables and returns a DataFrame.

Every job takes a session and a ``source``, either the source table directory or a ``Warehouse``.
Jobs with an ``output_dir`` write their result there under the job name, overwrite it on reruns,
and return the written rows. Other jobs return their result without writing it.
"""
