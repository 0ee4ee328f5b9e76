"""Pure-Python reference implementations that compute each job's expected output row by row.

These import neither Spark nor the library and are deliberately naive: files are read sequentially
and pairs are compared by brute force. The tests check the jobs against these results.
"""
