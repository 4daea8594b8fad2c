from hypothesis import settings

# Disable deadlines: examples compete with Spark for resources, so their timings are unreliable.
settings.register_profile("beside-spark", deadline=None, derandomize=True)
settings.load_profile("beside-spark")
