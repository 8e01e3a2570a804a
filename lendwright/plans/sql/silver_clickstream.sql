select distinct *
from loaded_clickstream
