"""Transformations from DataFrame to DataFrame, shared by the batch jobs and the streams.

Text always compares exactly, and a null user is a user of its own unless an operator says
otherwise. No operator needs a user's or an event id's rows to fit into one task. Most are
lazy; those that iterate, or must first find the busy keys, run jobs when they are called.
"""
