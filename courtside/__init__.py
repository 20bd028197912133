"""courtside: basketball statistics loading, trailing team-form features and
game-winner models, built as Spark DataFrame jobs.

Landed API responses (game logs, box scores, scoreboard polls, player lists,
career and profile responses) are parsed into typed tables, loaded
incrementally, turned into leak-free trailing features and fed to MLlib
classifiers that give each upcoming game a home win probability.
"""

__version__ = "0.1.0"
