"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames; the texts stay on the executors.
Code that runs inside tasks lives in the ``*_kernels`` modules, which ship with
the job.  Nothing outside this subpackage imports it.
"""
