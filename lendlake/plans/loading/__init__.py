"""Jobs that create, append to, update and restructure the stored tables.

Inputs are never modified. Each job writes to an ``output`` folder that any job can then use as
its source. It defaults to a new folder under the cluster's shared checkpoint directory.
"""
