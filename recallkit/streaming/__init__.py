"""Structured Streaming jobs over landed files and stored service answers.

Every job reads a folder of files as a stream with a declared schema, keeps
its progress (and any state) in a checkpoint folder, processes what is
available and stops (``trigger(availableNow=True)``), so it can run on a
schedule and resume after a stop or a lost executor.
"""
