"""Brute-force reference model of every job: plain Python loops over lists of dicts, sharing no code with the library.

``Model(folder).<job>()`` returns the expected rows for the job of that name.
"""
