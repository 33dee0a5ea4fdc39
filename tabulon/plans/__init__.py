"""Jobs: each takes a session and a folder of tables and returns a DataFrame.

sellers, bars, movies, rating_cleaning, profiles, features, models and
recommend group the jobs by the table they analyse.
"""
