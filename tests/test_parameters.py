"""Parameter lists from JSON files of all forms."""

import os
import uuid

import pytest

from pricetide.sources.parameters import read_parameter_lists


def write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    return folder


@pytest.fixture
def folder(scratch_dir):
    path = os.path.join(scratch_dir, f"parameters-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def test_all_forms_are_read(spark, folder):
    write(folder, {
        "params.json": '{\n  "cpuInstances": [],\n  "gpuInstances": [\n "g4.large",\n "g3.large", "g4.large", "with \\"quotes\\" and é" ]\n}',
        "regions.json": '﻿{"Regions": [\n {"Endpoint": "e1", "RegionName": "us-west-2", "OptInStatus": "x"},\n {"RegionName": "eu-1"}]}\n',
        "product_descriptions.json": '\n[ "Linux/UNIX",\n "Windows, [VPC]" ]',
        "notes.txt": "no list"})
    got = {r.list_name: r["items"] for r in read_parameter_lists(spark, folder).collect()}
    assert got == {"cpu_instances": [], "gpu_instances": ["g4.large", "g3.large", "g4.large", 'with "quotes" and é'],
                   "regions": ["us-west-2", "eu-1"], "product_descriptions": ["Linux/UNIX", "Windows, [VPC]"]}


def test_a_broken_file_is_an_error(spark, folder):
    write(folder, {"params.json": '{"gpuInstances": ["g4.large"'})
    with pytest.raises(Exception, match="(?i)malformed"):
        read_parameter_lists(spark, folder).collect()
