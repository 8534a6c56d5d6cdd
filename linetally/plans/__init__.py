"""Named jobs: inputs read from a folder of landing tables, results returned and published.

``words`` covers the play text, ``posts`` the Q&A dump, ``discussions`` its threads,
``history`` its standing post table, ``search`` its word index, ``prices`` the sale feeds,
``exams`` the exam results and published means, and ``landing`` the landing audit.
``launcher`` runs any job from the command line.
"""
