"""Jobs over the stored tables.

Each public function takes a session and the root folder of the tables and
returns a DataFrame; they are the entry points a scheduler or notebook calls.
"""
