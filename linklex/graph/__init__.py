"""Graph algorithms.

By convention, *nodes* have a unique ``node`` column and *links* are distinct ``src``, ``dst`` rows.
*Edges* are raw input: they may contain duplicates and null ``dst`` values.
"""
