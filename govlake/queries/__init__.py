"""Entry points: every job and report as a function of a session and a folder.

``tables``, ``maintenance`` and ``streams`` take a feed folder, run a load into scratch space and
return what was stored. The other modules only read, and take a feed folder or a lakehouse.
"""
