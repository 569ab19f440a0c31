import pytest

from retailpulse.operators import cdc


def test_masks(spark):
    # Names and numbers are made up for the test.
    df = spark.createDataFrame(
        [("1", "张小三", "13800001111"), ("2", None, None), ("3", "", "+86 13800001111"),
         ("4", "Li", "010-1234-5678"), ("5", "𠀀x", "1380000111122")],
        "id string, consignee string, consignee_tel string")
    got = {r.id: (r.consignee_masked, r.consignee_tel_masked) for r in cdc.mask_order_pii(df).collect()}
    assert got == {"1": ("张**", "138****1111"), "2": (None, None), "3": ("", "+86 138****1111"),
                   "4": ("L**", "010-1234-5678"), "5": ("𠀀**", "138****111122")}
