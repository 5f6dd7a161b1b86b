"""The typed ad-log table: 85 nullable columns in fixed positional order.

The raw log is one comma-separated record per line with the fields in
exactly this order; ingest names and types the first 85 of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ad-log columns in positional order, as "name type" pairs
# (string, int or double). Position p of a raw line is the p-th entry.
AD_LOG_COLUMNS_TEXT = """
sessionid string
advertisersid int
adorderid int
adcreativeid int
adplatformproviderid int
sdkversion string
adplatformkey string
putinmodeltype int
requestmode int
adprice double
adppprice double
requestdate string
ip string
appid string
appname string
uuid string
device string
client int
osversion string
density string
pw int
ph int
long string
lat string
provincename string
cityname string
ispid int
ispname string
networkmannerid int
networkmannername string
iseffective int
isbilling int
adspacetype int
adspacetypename string
devicetype int
processnode int
apptype int
district string
paymode int
isbid int
bidprice double
winprice double
iswin int
cur string
rate double
cnywinprice double
imei string
mac string
idfa string
openudid string
androidid string
rtbprovince string
rtbcity string
rtbdistrict string
rtbstreet string
storeurl string
realip string
isqualityapp int
bidfloor double
aw int
ah int
imeimd5 string
macmd5 string
idfamd5 string
openudidmd5 string
androididmd5 string
imeisha1 string
macsha1 string
idfasha1 string
openudidsha1 string
androididsha1 string
uuidunknow string
userid string
iptype int
initbidprice double
adpayment double
agentrate double
lomarkrate double
adxrate double
title string
keywords string
tagid string
callbackdate string
channelid string
mediatype int
"""

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_COLUMNS: list[tuple[str, str]] = [
    (name, kind) for name, kind in (line.split() for line in AD_LOG_COLUMNS_TEXT.strip().splitlines())
]

AD_LOG_FIELD_COUNT = len(AD_LOG_COLUMNS)

AD_LOG_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in AD_LOG_COLUMNS])
