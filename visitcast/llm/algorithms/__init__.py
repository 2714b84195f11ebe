"""Array algorithms that the operators run inside Spark tasks on bounded chunks of data."""
